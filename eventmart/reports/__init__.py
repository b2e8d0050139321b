"""Dashboard reports and KPIs."""
