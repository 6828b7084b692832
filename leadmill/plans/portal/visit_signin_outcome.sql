WITH first_pages AS (
    FROM panel_pages QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY page_id) = 1
), deciding_pages AS (
    FROM panel_pages WHERE page_kind = 'panel'
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY if(http_status = 200, page_id, NULL) NULLS LAST, page_id DESC
    ) = 1
)
SELECT visit_id, f.account_id, f.fetched_at AS started_at,
    CASE WHEN d.http_status = 200 THEN 'signed_in'
        WHEN visit_id NOT IN (SELECT visit_id FROM panel_pages WHERE page_kind = 'signin' AND http_status < 400)
            THEN 'signin_unavailable'
        WHEN d.http_status IS NULL THEN 'no_answer'
        ELSE 'refused' END AS outcome,
    d.page_id AS panel_page_id, d.http_status AS panel_status
FROM first_pages f LEFT JOIN deciding_pages d USING (visit_id)
