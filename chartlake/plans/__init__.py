"""End-to-end pipelines that chain several jobs: the lake run and the central index load."""
