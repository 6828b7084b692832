SELECT * EXCLUDE (account_id, fetched_at, lead_at, turn), '2026-01-01 09:00:00' AS imported_at
FROM staged_leads
