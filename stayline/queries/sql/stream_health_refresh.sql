-- needs: health_scores
SELECT * FROM health_scores
