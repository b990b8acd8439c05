WITH RECURSIVE schedule AS (
    SELECT unnest(['2025-04-01', '2025-07-01', '2025-10-01', '2026-01-01', '2026-01-02']::TIMESTAMP[]) AS run_at,
           unnest(range(1, 6)) AS run_no
), loads AS (
    SELECT 0::BIGINT AS run_no, NULL::TIMESTAMP AS run_at, NULL::TIMESTAMP AS mark_before, 0::BIGINT AS row_count,
           NULL::TIMESTAMP AS mark_after
    UNION ALL
    SELECT s.run_no, s.run_at, l.mark_after, count(record_id), coalesce(max(changed_at), l.mark_after)
    FROM loads l
    JOIN schedule s ON s.run_no = l.run_no + 1
    LEFT JOIN customer_feed ON landed_at <= s.run_at AND (l.mark_after IS NULL OR changed_at > l.mark_after)
    GROUP BY s.run_no, s.run_at, l.mark_after)
SELECT run_at, mark_before, row_count, mark_after FROM loads WHERE run_no > 0
