WITH sized AS (
    SELECT list_distinct(r.interests) AS tags, len(tags) AS t, len(list_distinct(inviter.interests)) AS p,
           t + p - len(list_distinct(r.interests || inviter.interests)) AS c
    FROM readers r JOIN readers inviter ON inviter.user_id = r.invited_by
    WHERE r.interests IS NOT NULL AND inviter.interests IS NOT NULL
), measured AS (
    SELECT count(*) AS n, avg(c / greatest(p, 1)) AS "precision", avg(c / greatest(t, 1)) AS recall,
           avg(2 * c / greatest(p + t, 1)) AS f1, avg(c / greatest(p + t - c, 1)) AS accuracy,
           sum(c) / nullif(sum(p), 0) AS micro_precision, sum(c) / nullif(sum(t), 0) AS micro_recall,
           avg((p = c AND t = c)::INT) AS subset_accuracy,
           avg(p + t - 2 * c) / (SELECT nullif(count(DISTINCT tag), 0) FROM (SELECT unnest(tags) AS tag FROM sized))
               AS hamming_loss
    FROM sized
)
SELECT coalesce(COLUMNS(*), 0) FROM measured
