"""Pipeline orchestration: shared stages and the jobs that publish and maintain tables."""
