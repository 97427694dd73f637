SELECT seq, name, link, t AS tick, dense_rank() OVER (ORDER BY t) AS burst_no,
       row_number() OVER (ORDER BY t, seq) AS send_no
FROM published
