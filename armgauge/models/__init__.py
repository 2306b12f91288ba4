"""Models fitted to the experiment's data.

Each returns its main table together with side tables such as parameters or held-out quality.
Functions that run inside tasks are nested, so executors need numpy but not this package.
"""
