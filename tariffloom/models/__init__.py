"""Customer segmentation and risk models."""
