-- The newest report of each sale.
-- uses: reports
SELECT * FROM reports QUALIFY version = max(version) OVER (PARTITION BY nsu)
