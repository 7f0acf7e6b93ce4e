-- uses: checked
SELECT * FROM checked WHERE problem IS NULL
