"""Weekly credit-risk scoring of subscription companies on Spark."""
