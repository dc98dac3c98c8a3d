"""Whole jobs: derived tables over a raw folder, builds that write the layers."""
