"""Models of grants and activity: denials, grant recommendations, trends, roles and anomalies."""
