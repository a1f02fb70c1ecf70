"""Named end-to-end jobs over a folder of input tables."""

from carepanel.plans.pipeline import Pipeline

__all__ = ["Pipeline"]
