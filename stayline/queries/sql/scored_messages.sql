-- Each clean message once, with its keyword score.
-- needs: clean_messages, keyword_scores
SELECT DISTINCT clean.*, sentiment_score
FROM clean_messages clean
JOIN message_log raw USING (tweet_id)
JOIN keyword_scores ON keyword_scores.text = raw.text
