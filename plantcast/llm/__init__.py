"""Preparation of training text: cleaning, de-duplication, mixing, packing and archives.

Nothing else in the package imports this subpackage. Operators take and return
DataFrames; texts are UTF-8 strings, and a null text counts as empty unless an operator
says otherwise.
"""

from plantcast.session import ship_by_value

# functions travel to the workers with the job, so these need not have the package
ship_by_value()
