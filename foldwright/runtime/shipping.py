"""Code that many small jobs send to their tasks."""

import pickle

from pyspark import cloudpickle


class PickledOnce:
    """Stands for a value in a task's function, and arrives in the task as that value itself.

    This package's code travels with its tasks. Pickling it takes about as long as a small task.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
