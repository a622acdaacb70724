-- Thumbnail address of every line's image.
SELECT id, CASE WHEN image_url IS NULL OR image_url = '' THEN NULL
                WHEN contains(image_url, 'cdn.example.com') THEN replace(image_url, '/image/upload/', '/image/upload/w_100,h_100,c_fill,q_auto,f_auto/')
                ELSE image_url END AS thumbnail_url
FROM products
