-- uses: newest_forecasts
SELECT nsu, parcela, data_lancamento AS data_prevista_pagamento FROM newest_forecasts
