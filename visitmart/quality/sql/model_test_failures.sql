-- uses: tested_values
SELECT * RENAME (faults AS failures) FROM tested_values WHERE faults > 0
