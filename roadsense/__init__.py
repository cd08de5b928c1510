"""Station registry and traffic analytics for highway detector networks, on Spark."""

from roadsense.registry import Registry
from roadsense.session import create_session
from roadsense.sources.dataset import Dataset
from roadsense.sources.store import Store

__all__ = ["Dataset", "Registry", "Store", "create_session"]
