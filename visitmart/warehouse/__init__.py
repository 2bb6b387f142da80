"""The dimensional model: staging views, five dimensions, two fact tables and three monthly marts."""
