SELECT token_id, word, lower(word) AS lc FROM ({vertical_token_lines}) v
