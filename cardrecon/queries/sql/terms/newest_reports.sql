-- The newest report of each instalment.
-- uses: reports
SELECT * FROM reports QUALIFY version = max(version) OVER (PARTITION BY nsu, parcela)
