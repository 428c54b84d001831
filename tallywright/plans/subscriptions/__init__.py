"""Subscriptions: recurring revenue, retention, lifetime value and churn risk."""
