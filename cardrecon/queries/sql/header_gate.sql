-- uses: extrato_envelopes
SELECT * FROM extrato_envelopes
