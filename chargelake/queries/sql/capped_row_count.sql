-- uses: raw_rows
SELECT least(count(*), 500) AS n_rows FROM raw_rows
