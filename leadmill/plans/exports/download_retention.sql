SELECT file_id, account_id, file_name, modified_at, octet_length(content)::BIGINT AS size_bytes,
    ((epoch_us(TIMESTAMP '2026-01-01 09:00:00') - epoch_us(modified_at)) // 86400000000)::INTEGER AS age_days
FROM export_files
WHERE modified_at < TIMESTAMP '2025-12-25 09:00:00'
