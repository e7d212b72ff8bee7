-- Instalments that are only forecast and have no override.
-- uses: newest_reports
SELECT * FROM newest_reports ANTI JOIN antecipacao_override USING (nsu, parcela)
WHERE tipo_lancamento = 'Previsão'
