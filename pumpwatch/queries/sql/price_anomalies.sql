SELECT * FROM group_zscore WHERE z_score >= 2 OR z_score <= -2 ORDER BY -abs(z_score)
