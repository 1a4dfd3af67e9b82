SELECT 'cards' AS entity, file_id, 'raw/winscp/cards/ingest_date=' || ingest_date AS folder,
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM card_files
UNION ALL
SELECT 'users', file_id, 'raw/lake/users/ingest_date=' || ingest_date, strlen(content), sha256(content)
FROM user_files
