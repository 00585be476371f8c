"""Pipeline jobs that process data through multiple layers in sequence."""

from orderloom.plans.erasure import customer_erasure
from orderloom.plans.medallion import (
    medallion_catalog_run,
    medallion_restart,
    medallion_run,
)
from orderloom.plans.update import medallion_update

__all__ = [
    "customer_erasure",
    "medallion_catalog_run",
    "medallion_restart",
    "medallion_run",
    "medallion_update",
]
