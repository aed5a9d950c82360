"""Column functions over images, vectors and logits.

``pixels`` holds the per-pixel work (checks, maps, fingerprints) as Arrow-batched NumPy
functions, ``geometry`` the bilinear resize and crops, ``codecs`` PNG and BMP decoding and PNG
encoding, ``network`` the generator and discriminator passes, ``losses`` the cross-entropy and
``names`` file names. Each returns a Spark Column.
"""
