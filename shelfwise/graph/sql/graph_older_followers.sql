SELECT dst AS user_id, followed.age, count(*) AS older_followers, avg(follower.age) AS mean_follower_age
FROM follow_edges JOIN readers follower ON follower.user_id = src JOIN readers followed ON followed.user_id = dst
WHERE followed.age >= 0 AND followed.age < follower.age AND follower.age <= 120
GROUP BY ALL
