-- uses: matched_deposits, newest_reports, newest_forecasts
SELECT
    (SELECT count(*) FROM matched_deposits) AS depositos,
    (SELECT count(*) FROM matched_deposits WHERE match_status <> 'sem_extrato') AS matched,
    (SELECT count(*) FROM matched_deposits WHERE match_status = 'sem_extrato') AS sem_extrato,
    (SELECT count(*) FROM newest_reports) AS portal,
    (SELECT count(*) FROM newest_forecasts) AS previsoes,
    (SELECT count(*) FROM newest_reports SEMI JOIN antecipacao_override USING (nsu, parcela))
        AS overrides,
    (SELECT count(*) FROM newest_reports WHERE tipo_lancamento = 'Liquidação Normal') AS linked
