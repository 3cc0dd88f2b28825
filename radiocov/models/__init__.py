"""Models trained on the measurement data.

Training is distributed, using MLlib or plain aggregations. Only a few coefficients are collected to
the driver, and they are applied as SQL expressions, so scoring never starts a Python worker.
"""
