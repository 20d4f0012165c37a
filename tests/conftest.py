"""Fixtures that every test module can ask for."""

from comparing import folder, odd_folder, small_folder, spark

__all__ = ["folder", "odd_folder", "small_folder", "spark"]
