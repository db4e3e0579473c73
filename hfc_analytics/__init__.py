"""Node health, capacity planning and utilization feeds for cable (DOCSIS) networks, built on PySpark."""
