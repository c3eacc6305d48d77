-- uses: deciles
SELECT unitid, as_of_year, score, decile FROM deciles WHERE among = 'ratings'
