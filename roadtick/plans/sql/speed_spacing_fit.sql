SELECT link, count(*) AS n_obs, if(count(DISTINCT speed) = 1, 0, regr_slope(speed, spacing)) AS slope,
       regr_intercept(speed, spacing) AS intercept,
       CASE WHEN count(DISTINCT speed) > 1 THEN corr(speed, spacing) ** 2 END AS r_squared
FROM observations
WHERE spacing > 0 AND spacing <= 100 AND speed >= 0
GROUP BY link
HAVING count(*) >= 30 AND count(DISTINCT spacing) >= 2
