"""Extract the main content of web pages using a conditional random field over text blocks."""
