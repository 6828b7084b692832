WITH RECURSIVE phones AS (
    SELECT DISTINCT email, right(digits, 10) AS phone_key
    FROM (SELECT email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM clean_rows)
    WHERE email <> '' AND length(digits) >= 10
),
personal AS (FROM phones QUALIFY count(DISTINCT lower(email)) OVER (PARTITION BY phone_key) <= 5),
emails AS (SELECT DISTINCT email FROM clean_rows WHERE email <> ''),
links AS (
    SELECT a.email, b.email AS other FROM personal a JOIN personal b USING (phone_key)
    UNION ALL
    SELECT a.email, b.email FROM emails a JOIN emails b ON lower(a.email) = lower(b.email)
),
reached(email, other) AS (
    SELECT email, email FROM emails
    UNION
    SELECT r.email, l.other FROM reached r JOIN links l ON l.email = r.other
)
SELECT email, min(other) AS cluster_email, count(*) AS cluster_size FROM reached GROUP BY email
