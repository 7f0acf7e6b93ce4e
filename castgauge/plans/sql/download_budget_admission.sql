-- uses: admissions
FROM admissions
