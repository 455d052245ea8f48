"""DataFrame operators: audits, cleaning, joins, features, exploration, models, evaluation."""
