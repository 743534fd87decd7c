"""Shop acquisition, funnel conversion and churn."""
