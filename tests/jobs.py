from showroom.jobs import JOBS

__all__ = ["JOBS"]
