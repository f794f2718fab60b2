WITH sets AS (
  SELECT DISTINCT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
  FROM act_gig s JOIN gig g ON g.gigid = s.gigid AND g.gigstatus = 'G'
), heads AS (
  SELECT DISTINCT s.gigid, a.actname
  FROM sets s JOIN act a ON a.actid = s.actid
  WHERE s.endtime = (SELECT MAX(o.endtime) FROM sets o WHERE o.gigid = s.gigid)
), fans AS (
  SELECT DISTINCT h.actname, k.customername FROM heads h JOIN ticket k ON k.gigid = h.gigid
), shared AS (
  SELECT a.actname, b.actname AS other_actname, COUNT(*) AS shared_customers
  FROM fans a JOIN fans b ON a.customername = b.customername AND a.actname <> b.actname
  GROUP BY a.actname, b.actname
)
SELECT actname, CAST(rank AS INTEGER) AS rank, other_actname, shared_customers
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY actname ORDER BY shared_customers DESC, other_actname) AS rank FROM shared)
WHERE rank <= 5
