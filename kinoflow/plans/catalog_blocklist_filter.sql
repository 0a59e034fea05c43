SELECT media_id, title, category_name FROM media_catalog
WHERE title IS NOT NULL
  AND NOT (contains(title, '3D') OR contains(title, 'HDR') OR contains(title, 'Dolby Vision')
           OR contains(title, 'DRM') OR contains(title, '4K') OR contains(title, 'Atmos'))
