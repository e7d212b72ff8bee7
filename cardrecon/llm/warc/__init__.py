"""WARC records (ISO 28500) and a content-addressed archive for storing them.

A record is represented by two binary columns. `head` holds the WARC header and, for an HTTP message,
the HTTP header, each with its terminating blank line. `payload` holds the rest of the content
block. Concatenating the head, the payload and two CRLFs reproduces the record byte for byte.
"""
