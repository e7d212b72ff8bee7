-- The newest forecast of each instalment that has one.
-- uses: reports
SELECT * FROM reports
WHERE tipo_lancamento = 'Previsão'
QUALIFY version = max(version) OVER (PARTITION BY nsu, parcela)
