"""The lending-library mart: cleaning, staging, star schema, marts, reports and jobs."""
