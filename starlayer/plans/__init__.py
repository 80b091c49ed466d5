"""The bronze, silver and gold layers of the warehouse, and the jobs that load, merge and publish them."""
