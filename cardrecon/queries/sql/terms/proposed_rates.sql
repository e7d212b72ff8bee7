-- The proposed rate card, in percent.
SELECT * FROM (VALUES
    ('Visa Débito', 'a_vista', 0.95),
    ('Master Débito', 'a_vista', 0.95),
    ('Elo Débito', 'a_vista', 1.30),
    ('Visa Crédito', 'a_vista', 1.74),
    ('Visa Crédito', 'parcelado', 2.05),
    ('Master Crédito', 'a_vista', 1.74),
    ('Master Crédito', 'parcelado', 2.05),
    ('Elo Crédito', 'a_vista', 2.04),
    ('Elo Crédito', 'parcelado', 2.71)
) AS card(codigo_produto, tipo_parcelamento, rate)
