-- The details of accepted TRICARD files.
-- uses: tricard_cut, tricard_verdicts
SELECT tricard_cut.*, header_date
FROM tricard_cut JOIN tricard_verdicts USING (file_name)
WHERE reason IS NULL AND part = 'detail'
