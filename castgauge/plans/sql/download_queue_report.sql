-- uses: admissions
SELECT tier, count(*) AS n_waiting, sum(size_bytes)::DOUBLE AS waiting_bytes,
    count(*) FILTER (decision = 'admitted') AS n_admitted,
    sum(if(decision = 'admitted', size_bytes, 0))::BIGINT AS admitted_bytes
FROM admissions GROUP BY tier
