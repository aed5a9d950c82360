"""Input tables by name, image-file selection from a file listing or a folder, and the
``pngfolder`` data source that writes one file per row."""
