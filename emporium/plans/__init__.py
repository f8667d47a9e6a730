"""The models: staging views, intermediate rollups, star schema, monthly marts and checks."""
