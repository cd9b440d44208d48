"""Whole jobs: the detail refresh, the five marts, and the serving queries over them."""
