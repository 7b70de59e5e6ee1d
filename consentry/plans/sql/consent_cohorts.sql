WITH clock AS (SELECT TIMESTAMP '2025-12-31 23:59:59' AS now),
people AS (
  SELECT citizen_id, date_trunc('month', registration_date)::DATE AS cohort_month
  FROM citizens, clock WHERE registration_date <= now),
months AS (
  SELECT c.cohort_month, m::DATE AS month,
         least(m + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND, now) AS t
  FROM (SELECT DISTINCT cohort_month FROM people) c, clock,
       unnest(generate_series(c.cohort_month::TIMESTAMP, now, INTERVAL 1 MONTH)) AS g(m)),
answers AS (
  SELECT m.cohort_month, m.month, p.citizen_id, EXISTS (
    SELECT 1 FROM consent_records r
    WHERE r.citizen_id = p.citizen_id AND r.granted_date <= m.t
      AND (r.expiry_date IS NULL OR r.expiry_date >= m.t)
      AND (r.revoked_date IS NULL OR r.revoked_date > m.t)
      AND NOT coalesce(r.consent_status = 'REVOKED' AND r.revoked_date IS NULL, FALSE)
      AND NOT coalesce(r.consent_status = 'EXPIRED'
                       AND (r.expiry_date IS NULL OR r.expiry_date > (SELECT now FROM clock)), FALSE)) AS yes
  FROM months m JOIN people p ON p.cohort_month = m.cohort_month)
SELECT cohort_month, month, count(*) AS citizens, count(*) FILTER (WHERE yes) AS consenting,
       floor(count(*) FILTER (WHERE yes) * 20000 / count(*)::DOUBLE / 2 + 0.5) / 100 AS consenting_pct
FROM answers GROUP BY cohort_month, month
