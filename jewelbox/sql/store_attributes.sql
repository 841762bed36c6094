SELECT * FROM store_attributes
