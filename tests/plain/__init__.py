"""Pure-Python reference implementations that compute each job's expected output row by row.

Each reference function is named after the job it verifies and takes a :class:`Tables`. This
package shares no code with the library.
"""
