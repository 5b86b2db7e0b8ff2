"""Order-fulfilment and supply-risk analytics on PySpark.

``plans`` and ``streaming`` contain the entry points, which take a session and a dataset. The lower layers
(``operators``, ``quality``, ``incidents``, ``synthesis``, ``models``) take and return DataFrames.
"""

__version__ = "0.1.0"
