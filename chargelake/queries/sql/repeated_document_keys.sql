-- uses: metadata_documents
SELECT session_uid, count(*) AS n_rows FROM metadata_documents GROUP BY ALL HAVING count(session_uid) > 1
