"""Read, validate and repair landed pages.

The jobs take a DataFrame of files, as returned by ``lauter.sources.bronze.read_files``.
"""
