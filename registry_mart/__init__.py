"""PySpark jobs that clean, enrich, validate, publish and analyse electric-vehicle registrations."""
