-- needs: all_texts, keyword_scores
SELECT source, customer_id, date, t.text, positive_hits, negative_hits, sentiment_score
FROM all_texts t JOIN keyword_scores k ON t.text IS NOT DISTINCT FROM k.text
