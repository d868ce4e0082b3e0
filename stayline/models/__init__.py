"""Machine learning models: churn and sentiment classification, clustering, and evaluation."""
