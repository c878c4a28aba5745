"""ML models for price and rent prediction, title language detection and market segmentation."""
